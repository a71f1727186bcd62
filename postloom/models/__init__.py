"""Models trained on the stored posts with Spark ML."""
