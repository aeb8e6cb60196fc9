"""Change-request batches (patches, creates, deletes) and the whole feed."""
