"""DataFrame-to-DataFrame steps of the warehouse and the converter."""
