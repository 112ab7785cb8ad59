"""Query plans over the star: reports, dimension builds, checks and analytics."""
