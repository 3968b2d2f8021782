"""DataFrame -> DataFrame operators of the traffic domain."""
