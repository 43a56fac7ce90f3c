"""Long-running Structured Streaming queries and the service that runs the three main ones."""
