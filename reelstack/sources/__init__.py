"""Landing-file ingestion: delimited readers, routing, load policies and load history."""
