"""Sources and sinks: delivered text lines, typed ingest and the page table store."""
