"""Machine learning models trained on sales history: prediction, forecasting, segmentation and recommendation."""
