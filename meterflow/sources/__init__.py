"""Readers, warehouse tables and file exports."""
