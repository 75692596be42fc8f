"""Four clustering algorithms for customer segmentation, and silhouette scores to compare them."""
