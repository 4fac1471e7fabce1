"""Jobs: storage layouts, idempotent writes and the runnable entry points."""
