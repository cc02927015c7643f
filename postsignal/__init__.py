"""Predict and analyse the scores of forum posts on Apache Spark."""
