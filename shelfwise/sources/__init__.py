"""Sources and sinks: landed tables, typed raw loads, landing jobs and the
versioned table store."""
