"""Catalogue analytics and recommendation jobs on Spark DataFrames."""
