"""Models for disenrollment risk and duplicate record detection."""
