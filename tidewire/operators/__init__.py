"""DataFrame -> DataFrame operators of the bronze, silver and gold layers,
the marts, the statistics and the data-quality views."""
