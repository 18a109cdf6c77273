"""Batch jobs that write data: provisioning, the batch layer, archive and table maintenance, and reporting."""
