"""DataFrame -> DataFrame operators for the analyses."""
