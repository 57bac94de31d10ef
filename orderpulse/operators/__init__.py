"""DataFrame -> DataFrame operators over the status-event log."""
