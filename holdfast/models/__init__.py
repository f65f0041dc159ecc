"""Models for segmentation, churn classification and campaign effects."""
