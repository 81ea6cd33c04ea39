"""Whole plans: the batch pipeline, reports and the registered jobs."""
