"""MLlib stages, classifiers, scoring and confusion-based metrics."""
