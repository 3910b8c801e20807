"""DataFrame -> DataFrame operators: indicators, panels, samples, metrics."""
