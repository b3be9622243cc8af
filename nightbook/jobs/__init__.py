"""Jobs that modify warehouse tables. Each job commits its writes atomically."""
