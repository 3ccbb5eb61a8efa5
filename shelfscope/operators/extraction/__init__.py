"""Extract product rows, links and work queues from stored web responses."""
