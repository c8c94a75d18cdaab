"""Readers and writers: landed-file parsing, table loading and snapshot stores."""
