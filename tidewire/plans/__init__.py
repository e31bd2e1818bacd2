"""Plans over a folder of raw tables: the layer plans, every batch query,
the writing jobs and the reference SQL used to check the queries."""
