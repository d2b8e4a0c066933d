"""Sync files to an object store by checksum and audit the store's contents."""
