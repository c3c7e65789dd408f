"""Models trained on the feed. Each job saves its model to ``out_dir`` and uses the saved copy for inference."""
