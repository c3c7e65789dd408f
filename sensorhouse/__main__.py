from sensorhouse.cli import main

main()
