"""Reading and writing: source exports, the event store, fact tables, the topic,
and the external document and SQL stores."""
