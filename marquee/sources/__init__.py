"""Reading and writing the star: raw tables, text exports, JDBC and warehouse folders."""

from marquee.sources.star import Star, read_star, read_table

__all__ = ["Star", "read_star", "read_table"]
