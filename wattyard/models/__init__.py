"""Models trained on telemetry data. Training and scoring both run on Spark."""
