"""Feature preparation and models on Spark MLlib: regression, classification, clustering, ALS."""
