"""Jobs that read wide-format measurements and publish them to topics."""
