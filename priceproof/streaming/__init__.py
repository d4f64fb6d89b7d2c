"""Streaming jobs. Each processes all available files, stops, and returns its stored table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. No job uses a watermark:
reports can arrive days late and must still be included, so every merge is independent of arrival order.
"""
