"""Structured Streaming jobs that keep tables up to date as sales arrive.

Reports can arrive months late and must still be counted, so none of these jobs uses a watermark.
Each job resumes from its state under `Outputs.root` without data loss or double counting.
"""
