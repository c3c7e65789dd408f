"""Jobs that load the denormalised feed into the department, product, sensor and fact tables."""
