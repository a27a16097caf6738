"""DataFrame-to-DataFrame building blocks of the segmentation jobs."""
