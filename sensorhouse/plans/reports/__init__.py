"""Reports on the stored facts and on the sensors, products and departments in the feed."""
