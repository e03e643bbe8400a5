"""Road traffic analytics. A passage is a camera's sighting of a car at a road checkpoint, called a monitor.

Analyses take raw passages, whose fields are all strings. Many accept a ``by`` argument: extra grouping columns,
usually ``task_id``, that let a single pass over the data serve several requests.
"""
