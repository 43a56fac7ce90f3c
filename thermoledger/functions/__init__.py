"""Row-level expressions for payloads, XML, place names, timestamps and temperatures."""
