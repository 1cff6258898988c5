"""Change-log readers, snapshot conversion and sinks."""
