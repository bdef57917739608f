"""End-to-end jobs. Each takes `Inputs` and, if it writes data, an output location."""
