"""Models trained on marketplace history: placement, effect estimation, segmentation, prediction."""
