"""Data quality: the tests that gate each layer, and the reports that explain their failures."""
