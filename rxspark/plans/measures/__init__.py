"""Prescribing measures and the patient populations used to compare practices."""
