"""Data ingestion from table files, databases, directory trees and other sites' dumps."""
