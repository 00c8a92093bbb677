"""DataFrame operators: enrichment, drones, zones, panels, statistics, geofences, sketches, samples, classifier."""
