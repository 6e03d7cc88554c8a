"""Sources (warehouse tables, landed files, databases) and sinks."""
