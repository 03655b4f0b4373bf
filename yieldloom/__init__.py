"""Crop-yield analytics on Apache Spark: from raw weather, satellite and harvest feeds to forecasts."""
