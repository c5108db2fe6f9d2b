"""Jobs that write to the warehouse. Each is a plain function that any scheduler can call."""
