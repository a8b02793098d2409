"""Scans and sinks: catalog exports, topic folders, sink folders and the prediction CSV."""
