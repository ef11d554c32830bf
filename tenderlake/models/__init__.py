"""Models trained on the lake: segmentation, win probability, demand, trade classification and order anomalies."""
