"""Structured Streaming jobs with durable progress: each restart resumes from
its checkpoint and every micro-batch writes idempotently."""
