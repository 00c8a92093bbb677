"""Jobs that store outputs as committed versions: batch runs, merges, landing and dashboard refresh."""
