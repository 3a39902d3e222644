"""Runs the command-line application (see :mod:`cograph.app`)."""

from cograph.app import main

raise SystemExit(main())
