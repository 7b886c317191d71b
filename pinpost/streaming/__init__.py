"""End-to-end streaming jobs. Each job resumes from a checkpoint in its own folder.

No job sets a watermark, so late data is never dropped, and results do not depend on micro-batch
boundaries or order.
"""
