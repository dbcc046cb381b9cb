"""Readers and writers for the input tables, exports, batch files and manifests."""
