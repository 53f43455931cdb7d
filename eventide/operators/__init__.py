"""DataFrame -> DataFrame operators of the event metrics workload."""
