"""Market reports over the silver tables, the crawls and the historical export."""
