"""DataFrame -> DataFrame steps of the energy job."""
