"""Jobs that build and maintain a warehouse. Each is safe to interrupt at any point and rerun."""
