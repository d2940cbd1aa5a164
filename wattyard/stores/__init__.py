"""Query-optimized storage layouts for the message history, and their SQL catalog.

``typed``     payload keys as columns, partitioned by date, with a pack-to-date index
``stations``  bucketed and sorted by station, so that per-station operations avoid a shuffle
``catalog``   views and table functions that expose the dashboard queries in SQL
"""
