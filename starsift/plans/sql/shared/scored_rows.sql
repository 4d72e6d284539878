SELECT * FROM saved_predictions WHERE isfinite(label) AND isfinite(prediction)
