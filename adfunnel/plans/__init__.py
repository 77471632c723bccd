"""Composed pipelines: row preparation, the feature dataset, model training and the funnel."""
