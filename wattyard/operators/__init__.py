"""DataFrame transformations.

``ordered``, ``latest``, ``joins``, ``intervals`` and ``graph`` are the generic operators. They are
designed for skewed data, where one station, slot or pack may account for a third of all rows. The other
modules compose them into domain-specific transformations.
"""
