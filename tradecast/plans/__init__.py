"""End-to-end jobs and named entry points taking (spark, folder)."""
