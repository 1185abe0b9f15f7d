"""Reports on an event log, its runs and their tags. Events are always ordered by ``id``, never by ``ts``."""
