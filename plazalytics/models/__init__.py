"""Spark ML jobs: imputing unknown capital costs and predicting missing operation types."""
