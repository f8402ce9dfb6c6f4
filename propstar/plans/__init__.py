"""Table builds for the bronze, silver and gold layers, and the workflows that orchestrate them."""
